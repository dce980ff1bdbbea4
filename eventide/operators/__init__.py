"""Window, watermark, lateness and session operators over DataFrames."""
