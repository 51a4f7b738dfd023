"""Parse statement lines into one typed record per trip."""
