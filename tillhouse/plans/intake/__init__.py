"""Intake: validate files from arrival notifications and the inbox, and route them to validated/ or quarantine/."""
