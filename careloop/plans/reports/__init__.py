"""Performance reports for the follow-up program."""
