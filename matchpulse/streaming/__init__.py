"""Structured Streaming jobs: each reads a landed table or topic folder as a stream,
applies the same operators as the batch jobs, and writes through a checkpoint so a
stopped job resumes where it left off."""
