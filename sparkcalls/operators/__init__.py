"""Reusable DataFrame operators shared by the jobs in ``sparkcalls.plans``."""
