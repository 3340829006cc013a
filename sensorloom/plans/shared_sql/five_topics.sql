('temperature', 'humidity', 'pressure', 'light', 'sound')
