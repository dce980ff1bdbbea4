"""Named jobs: each takes a session and the folder holding the tables.

Every job reads the raw tables with declared schemas and returns a
DataFrame; jobs with a table sink also take the output folder.
"""
