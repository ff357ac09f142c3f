"""Incremental jobs over logger readings arriving as a stream."""
