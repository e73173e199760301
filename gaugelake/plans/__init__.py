"""Batch jobs for the data lake. Each can be interrupted at any point and safely rerun."""
