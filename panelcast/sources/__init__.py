"""Input table readers, and atomic writers that leave no partial output if a job is interrupted."""
