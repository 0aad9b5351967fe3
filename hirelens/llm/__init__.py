"""Preparation of training text: web pages and documents in, clean tokens out."""
