"""Typed reads, table-set writes and exports of the shop tables."""
