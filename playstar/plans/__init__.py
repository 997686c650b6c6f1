"""Jobs that read and write stored tables: loads, star builds and their checks."""
