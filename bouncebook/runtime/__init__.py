"""What jobs need from the application around them: its session, threads and shared folder."""
