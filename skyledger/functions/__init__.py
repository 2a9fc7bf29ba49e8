"""Column expressions shared by all jobs. None depends on the session time zone."""
