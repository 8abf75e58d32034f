"""The ``salesflow`` CLI, with one subcommand per job for use from a scheduler or shell."""
