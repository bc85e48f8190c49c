"""Inputs: listing tables (:mod:`.tables`) and scans of real files (:mod:`.files`)."""
