"""Readers that turn raw lines and message-queue frames into typed tables,
and writers for the tables the jobs publish."""
