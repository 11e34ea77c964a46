"""Readers and writers: raw tables, CSV dialects, landing and stored marts."""
