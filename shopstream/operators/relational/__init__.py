"""Skew-resistant joins, rankings and graph algorithms that stay distributed when one key holds most of the rows."""
