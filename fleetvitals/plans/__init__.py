"""Report plans: declarative specifications of report content and layout."""
