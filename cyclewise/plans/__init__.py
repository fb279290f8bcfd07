"""Jobs that read a data folder, build, write and register tables, and report."""
