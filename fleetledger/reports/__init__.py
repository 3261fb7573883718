"""Reconciliations, audits and spend reports over staging, the extract state and the fleet."""
