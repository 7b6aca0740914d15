"""Technical indicators: sliding-frame windows and recurrence scans."""
