select distinct * from folder_events
