"""Readers, writers and schemas for the HR warehouse."""
from talentflow.sources.tables import Warehouse, read_table
from talentflow.sources.workspace import checkpoint_root, scratch_path

__all__ = ["Warehouse", "checkpoint_root", "read_table", "scratch_path"]
