"""Readers, validation, quarantine, synthetic feeds and table writers."""
