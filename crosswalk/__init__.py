"""Spark jobs that keep healthcare providers' codes on external interfaces in sync with their NPI."""

from crosswalk.families import LAB, PM
from crosswalk.settings import Settings

__all__ = ["LAB", "PM", "Settings"]
