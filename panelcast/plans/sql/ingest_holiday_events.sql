SELECT date, type, locale, locale_name, description, transferred FROM holiday_events
