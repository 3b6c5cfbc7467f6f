SELECT user_key, event_time, category, watch_time, liked FROM $watch_rows
