"""Individual pipeline steps, for inspecting a job's intermediate results."""
