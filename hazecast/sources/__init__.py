"""Tables and files that the jobs read and write. Nothing here overwrites or deletes stored data."""
