"""Jobs that compose operators into pipelines that read from and write to storage."""
