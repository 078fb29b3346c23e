"""Scheduled jobs that read stored data and write tables or topics."""
