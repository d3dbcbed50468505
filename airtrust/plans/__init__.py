"""End-to-end jobs that compose operators and compute shared intermediate tables only once."""
