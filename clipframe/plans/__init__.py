"""Jobs and reports over a folder of source tables, one function per job."""
