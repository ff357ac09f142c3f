"""End-to-end jobs: each takes a session and the folder of landed tables."""
