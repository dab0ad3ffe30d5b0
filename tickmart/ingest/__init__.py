"""Ingestion of landed feed frames, analyst responses and CSV lines into typed raw tables."""
