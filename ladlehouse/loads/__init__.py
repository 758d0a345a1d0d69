"""Incremental loads into a `Warehouse`.

Each load writes its data before committing its cursor, and writes are idempotent. A run interrupted at any point can
therefore be safely restarted.
"""
