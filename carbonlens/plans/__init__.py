"""Composed outlooks, published documents and runnable jobs."""
