"""Quality audits for the message feed and its data."""
