"""Readers: decoded snapshot tables, raw landed files, timetable CSV."""
