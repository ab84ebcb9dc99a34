"""The six dashboard reports, each computed from the output of `activity.build_activity`."""
