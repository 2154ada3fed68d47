"""Batch jobs that persist their results. Each is safe to rerun if interrupted at any point."""
