"""Data sources: table folders, landing folders and the file formats they contain."""
