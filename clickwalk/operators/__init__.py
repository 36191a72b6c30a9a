"""Reusable DataFrame operators for sessions, funnels and chains, independent of any specific report."""
