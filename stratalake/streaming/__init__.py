"""Structured Streaming jobs that update lake tables incrementally as records arrive.

Each job takes a lake and a streaming DataFrame and returns named ``DataStreamWriter`` objects;
the caller sets the trigger and the checkpoint location. Every sink is idempotent per micro-batch,
so a restart from the checkpoint neither loses nor duplicates rows.
"""
