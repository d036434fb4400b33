"""Runnable queries over the warehouse tables, and the study refresh job."""
