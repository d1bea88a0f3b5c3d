"""End-to-end jobs built from the operators: boards, subsets, timetables,
exports, reports and network analytics."""
