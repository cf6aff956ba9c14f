"""Writers with explicit create, append and overwrite rules."""
