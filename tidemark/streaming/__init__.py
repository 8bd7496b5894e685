"""Jobs that read tables as streams and keep their results up to date."""
