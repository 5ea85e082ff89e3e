"""Safe writes to shared storage: output publishing, stage checkpoints and scratch tables."""
