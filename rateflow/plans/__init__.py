"""End-to-end jobs over a tables folder, one function per report."""
