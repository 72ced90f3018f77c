"""Runtime utilities: file system access, scratch storage and concurrent job submission."""
