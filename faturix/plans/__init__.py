"""End-to-end batch jobs composed of readers, operators and writers."""
