"""DataFrame operators shared by the builds, checks and reports."""
