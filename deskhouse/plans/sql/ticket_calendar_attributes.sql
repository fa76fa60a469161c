-- Every wide row with the calendar report's derived columns.
{{ticket_calendar_attributes_rows}}
