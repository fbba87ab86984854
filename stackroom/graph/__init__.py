"""Algorithms on the user-item review graph."""
