"""Fleet analytics across carriers and months, using each monthly statement's current version."""
