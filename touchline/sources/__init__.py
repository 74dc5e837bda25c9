"""Reading the landed raw documents and resolving each file to its current content."""
