"""Jobs that publish the reports as files, including the full refresh from CSV exports."""
