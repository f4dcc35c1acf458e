"""Readers for the recorded tables, the bus capture and the map documents."""
