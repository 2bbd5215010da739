"""The lake's business logic as DataFrame transforms, shared by batch and streaming jobs."""
