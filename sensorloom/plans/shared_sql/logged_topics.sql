('humidity', 'pressure', 'temperature')
