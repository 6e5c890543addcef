"""Views for the member, organizer and admin roles."""
