"""Readers for the register's record feed, JSON exports, saved API responses and landed tables."""
