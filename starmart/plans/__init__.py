"""Jobs that read the raw tables under a root and return their result."""
