"""Service analysis for a single timetable: days, headways, run times, vehicles and stops."""
