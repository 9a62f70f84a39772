"""DataFrame-to-DataFrame operators over the cleaned event log."""
