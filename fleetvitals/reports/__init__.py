"""Build report data from workbooks, templates and a mapping of specs."""
